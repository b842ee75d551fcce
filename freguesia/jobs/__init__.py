"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under the session's
checkpoint directory. See :class:`freguesia.jobs.inputs.Inputs` for the data directory layout.
"""
