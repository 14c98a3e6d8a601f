"""Models trained on the raw tables.

Predictive models are trained on data before a cut-off or on a subset of products. They return the
actual value alongside each prediction, so accuracy can be evaluated directly from the output.
"""
