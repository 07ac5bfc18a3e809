"""Find and redact personal data with Spark's own functions; no Python runs in the tasks.

Generators propose overlapping spans (`candidates`), boosted trees (`boosting`) score them by format
and context (`features`), and calibrated thresholds (`model`) select the redactions (`spans`).
`examples` makes up labelled sentences for those who have none of their own.
"""
