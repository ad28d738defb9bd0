"""quarry: batch analytics and machine learning on Spark DataFrames.

The library covers five kinds of data work:

* listing price statistics (valid-price filtering and mergeable count, mean and
  population-variance summaries), batch, incremental and streaming;
* tag analytics over array columns of an artist table (tag counts, top tags,
  rankings, paired-tag matches) and a delimited-text loader for artist exports;
* feature scaling and linear regression by gradient descent, including
  ``pyspark.ml`` stages that save and load;
* text preparation (cleaning, tokens, stop words, hashed term counts, TF-IDF,
  word vectors) and multi-label classification sweeps;
* the sources and sinks around them (quote-aware CSV, tab-separated results).

Subpackages:

``functions``  column expressions (valid prices, text cleaning, hashing, dot products)
``sources``    readers and writers
``operators``  DataFrame-to-DataFrame operators and ``pyspark.ml`` stages
``plans``      whole queries: ``(spark, tables_dir) -> DataFrame``
``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
