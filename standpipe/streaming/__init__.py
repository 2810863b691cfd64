"""Streaming jobs.

Data can arrive weeks late and must still be processed, so no job here sets a watermark. Each job
checkpoints to its output folder and resumes when restarted with the same folder. Results don't
depend on input order or micro-batch boundaries.

A ``start_`` function returns the running query, which stops after processing all available data,
or keeps running if given a trigger ``interval`` such as ``"5 minutes"``. A ``run_`` function
processes all available data and returns the result.
"""
