"""Operators that prepare training data for language models, as Spark jobs.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder.  Nothing else in the
package imports this subpackage.
"""
