"""Text-corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames, and a
function of (spark, folder) that applies it to a whole table. ``words``,
``pieces`` and ``components`` are shared helpers.
"""
