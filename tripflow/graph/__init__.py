"""Trip graph construction and algorithms, implemented as joins and aggregations on edge tables."""
