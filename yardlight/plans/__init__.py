"""Batch jobs, with one package per subject area.

Each module contains DataFrame transformations and entry points that take ``(spark, data_dir)`` and
keyword options. The adjacent ``sql`` directory defines each exact result in plain SQL.
"""
