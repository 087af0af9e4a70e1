"""DataFrame-to-DataFrame operators shared by pipelines and reports.

Every operator works on batch and streaming DataFrames alike unless its
docstring says otherwise.
"""
