"""DataFrame-to-DataFrame operators of the count and archive jobs.

Each operator takes and returns a DataFrame, so jobs are plain
``DataFrame.transform`` chains and every operator works on batch and
streaming input alike (except the ones that need a total arrival order,
which say so).
"""
