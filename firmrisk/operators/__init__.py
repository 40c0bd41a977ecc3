"""DataFrame operators: profiling, features, segmentation, ranking and evaluation."""
