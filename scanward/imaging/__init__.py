"""NumPy helpers that convert a file's bytes or pixels into scorer input inside a Spark task.

Spark's image data source can decode files on a file system but not a binary column, and the image store keeps files
as table rows. Plain PNGs, the bulk of the store, are therefore decoded here; other files fall back to that source.
"""
