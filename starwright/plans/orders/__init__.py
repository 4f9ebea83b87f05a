"""Wholesale orders: a star schema bucketed for shuffle-free joins, and its reports."""
