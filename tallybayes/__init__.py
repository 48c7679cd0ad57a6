"""Multinomial Naive Bayes text classification of story lines on Spark.

Subpackages:

* ``functions``: column expressions that parse story lines into headers, labels and terms.
* ``sources``: readers and writers for line tables, saved text models and stage outputs.
* ``operators``: DataFrame-to-DataFrame steps (counts, model, scoring, evaluation, profiling).
* ``plans``: jobs that read a folder of input tables and return a result DataFrame.
* ``streaming``: the same work over tables that keep receiving lines.
"""
