"""Jobs that compose operators and write their results to an output directory.

Every job is safe to rerun after an interruption, and none deletes its input or earlier results.
"""
