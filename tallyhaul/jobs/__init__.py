"""Job entry points that read input paths and write results to an output directory.

Each job owns the named subdirectories it writes and modifies nothing else in the output directory.
"""
