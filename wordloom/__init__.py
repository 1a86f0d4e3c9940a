"""wordloom: word statistics, term weights and grouped record summaries as Spark jobs.

The package is organised as

* ``sources``   readers of line tables, text files and comma or term-count records, and writers;
* ``functions`` column expressions (tokenizers, number parsing and rendering);
* ``operators`` DataFrame-to-DataFrame operators (counts, co-occurrence, TF-IDF, groups, ...);
* ``plans``     whole jobs over a data folder, composed from the operators;
* ``streaming`` the same jobs maintained over streams and incremental batches.
"""
