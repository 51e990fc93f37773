"""Facility stays: cohort, hospital-to-nursing-facility (SNF) transfers, readmissions and utilization.

A placeholder member ID can account for any share of the claims, causing severe data skew. Each job therefore
pre-aggregates claims by member and date before any per-member processing, so the rows per task are bounded by
the distinct dates rather than by the claim count.
"""
