"""Structured Streaming jobs: settlement ingest, latest vitals per patient, the live
campaign summary and hourly impression windows.

Every job checkpoints under the cluster's checkpoint folder (``spark.checkpoint.dir``),
keyed by job and input folder, so a stopped job resumes where it left off without losing
or repeating rows. ``start_*`` functions start the query (``available_now=False`` keeps it
running with a micro-batch every ``interval``); ``run_*`` functions drain the available
input and return the job's table.
"""
