"""Regression trees and random forests, trained per group or pooled over all rows."""
