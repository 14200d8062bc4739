"""DataFrame -> DataFrame operators: quality, change data capture, history, marts, features, text."""
