"""tabmine: data-mining jobs on Spark DataFrames.

Purchase-behaviour Markov chains, friend graphs, item similarity and
item-based recommendation, ALS, naive Bayes, gradient-descent linear models,
trees and forests, with their readers, cleaning, evaluation and streaming
maintenance. ``tabmine.plans`` holds the runnable jobs, ``tabmine.operators``
the DataFrame operators they are built from.
"""
