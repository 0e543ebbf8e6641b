"""Brand-mention and influencer analytics on Apache Spark.

The library turns raw social comments into per-month influence results: which
authors earned the most score from comments mentioning a tracked brand and
product, what each one's best comment was, and what its sentiment was.
Every step is a DataFrame transformation, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
