"""The batch jobs.

A job takes the session and the folder of input tables and returns its result as a DataFrame. Jobs
that store tables, models or reports also take ``output_dir``; see ``fleetwatt.sources.lake.Lake``.
Their ``publish_*`` functions do the same on DataFrames, which is how workflows chain them.
"""
