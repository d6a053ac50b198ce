"""Jobs that compose operators into pipelines from source inputs to persisted outputs.

A job is called as ``job(spark, source, ...)`` and returns its main result as a DataFrame. ``source`` is one or more
input directories (see ``Inputs``). A job that writes tables also takes an ``output`` directory (see ``Store``),
which defaults to the session's scratch space.
"""
