"""DataFrame transformations shared by the jobs and reports.

All are designed to tolerate data skew: a single address, page or day can account for any share of
the rows without those rows ending up in one task.
"""
