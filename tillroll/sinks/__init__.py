"""Output writers and their corresponding readers.

Each writer replaces one named subfolder of the output directory using Spark's overwrite mode.
The rest of the output directory is left unchanged.
"""
