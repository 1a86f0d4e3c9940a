"""Preparing text corpora for training language models.

Operators over a table of documents (``doc_id``, ``text``), its vectors and its web pages:

* ``tokenizing``, ``token_files``, ``byte_bpe``: text to token ids and back, and packed id files;
* ``packing``: token sequences of a fixed length with as little padding as possible;
* ``exact_dedup``, ``simhash``, ``repeated_text``, ``word_windows``: equal texts, near copies, and
  passages that occur more than once;
* ``periodic_runs``: words that repeat themselves over and over within a text;
* ``vector_search``, ``near_vectors``: nearest neighbours through learned partitions, and near copies through binary codes;
* ``url_rules``, ``toxicity``: rule lists for web addresses and a learned toxicity score;
* ``conversation_repair``: the fewest edits that give conversations a well-formed order of turns.

``queries`` runs each of them over a data folder. Unless an operator says otherwise: a null text
counts as an empty one, a row whose id is null is left out of the result (nothing could refer to
it), rows that share an id are judged one by one, and columns an operator does not read are ignored.
"""
