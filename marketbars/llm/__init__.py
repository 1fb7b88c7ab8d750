"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own general interface, and a job
function ``(spark, data_dir)`` that applies it to a whole table of a folder.
"""
