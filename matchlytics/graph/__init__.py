"""Opponent graph analytics: connected components, triangle counts, PageRank and communities.

Iterative algorithms write intermediate state to the shared checkpoint directory, which keeps query
plans short and limits recomputation after an executor failure to one step.
"""
