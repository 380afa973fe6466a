"""DataFrame-to-DataFrame operators. They read no paths and publish nothing.

Most only build a plan. A few start a job when called, to checkpoint an intermediate result or to
count a table before they broadcast it.
"""
