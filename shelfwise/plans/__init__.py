"""Runnable jobs: each takes a Spark session and the folder of the ERP extracts.

:mod:`shelfwise.plans.reports` runs single reports and returns the lazy
DataFrame; :mod:`shelfwise.plans.refresh` runs a dashboard's refresh, which
writes all of its tables and returns the main one.
"""
