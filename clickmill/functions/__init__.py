"""Column expressions shared by the jobs. All use Spark built-ins, so they run in the JVM.

Expressions used by every plan are written as SQL strings. Each takes one JVM call instead of
dozens, which matters for jobs that rebuild their plans for every micro-batch.
"""
