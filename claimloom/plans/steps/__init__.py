"""Individual steps of the main jobs, each run in isolation on a full input table.

Use these to debug a job's output by inspecting the effect of one rule before any others are applied.
Steps that transform a value return both the original and the result.
"""
