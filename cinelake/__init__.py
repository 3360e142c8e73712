"""cinelake: film-ratings, social-post and fitness-document analytics on Spark.

The library is a set of plain functions that take and return DataFrames:

* ``sources``   - readers and writers: delimited files with rejects, CSV, JSON
                  documents, text lines, JDBC tables, versioned table writes.
* ``functions`` - column expressions for cleaning text, typing numbers and
                  working with dates in UTC.
* ``operators`` - relational building blocks: pairing, co-occurrence, merges,
                  grouped aggregates, sequences, pattern mining, matrix
                  factorisation and lexicon sentiment.
* ``plans``     - the analytics jobs over the ratings, posts and workout tables,
                  each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs over the post capture.
"""

__version__ = "0.1.0"
