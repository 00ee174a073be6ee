"""Jobs that prepare text for language-model training.

Each module holds one operator with a general interface and, below it, the
function of ``(spark, folder)`` that applies it to the stored tables.
"""
