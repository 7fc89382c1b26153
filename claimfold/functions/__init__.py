"""Row-by-row expressions and projections. Nothing here shuffles or starts a job."""
