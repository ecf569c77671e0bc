"""Preparing text corpora for language-model training, on Spark.

Near and exact repeats, licence notices, source mixing, fingerprints, tokenising, scoring, language
identification, token files and vector search. Every operator takes and returns DataFrames, works on
whole tables and whole texts, and leaves grouping and shuffling to Spark; numpy runs inside tasks.
"""
