"""Preparing text corpora for language-model training, as Spark jobs.

Labelling (language, quality, toxicity, secrets, token counts), removing
copies (exact and near), mixing sources, encoding, and vector search. Each
operator takes DataFrames and column names; ``queries`` applies them to a
folder of Parquet tables.
"""
