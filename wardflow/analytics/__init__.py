"""Reports built on the silver and gold layers.

Two patterns keep the reports scalable. Rows are aggregated before ranking, so the input to a window
over departments, days or lengths of stay is bounded by the number of categories and dates. Patient
history is also pre-aggregated to one row per day before windowing. This limits data skew from
placeholder patient IDs, which account for a large share of all rows but then cost little more than
any frequent attender.
"""
