"""Batch jobs, one function per job, over DataFrames or a tables folder."""
