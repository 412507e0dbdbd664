"""Bayesian networks. Counting runs in Spark; only aggregates sized by the network are collected."""
