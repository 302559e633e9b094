"""tabprop: yes/no outcome prediction on Spark DataFrames.

Profiles tables, fills missing values from group statistics, derives and encodes
features, computes target rates and Bayes-style scores, trains and tunes MLlib
models, measures them with exact ROC AUC and exports their scores. Three jobs
are built from these operators: campaign email click propensity, stroke risk and
loan approval.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
