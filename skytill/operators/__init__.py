"""DataFrame-to-DataFrame transformations.

Operators never read or write user files. Those that iterate or reuse an intermediate result
materialize it eagerly in the shared scratch directory.
"""
