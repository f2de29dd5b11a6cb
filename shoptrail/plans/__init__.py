"""Query plan building blocks that preserve parallelism under data skew."""
