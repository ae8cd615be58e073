"""Output sinks other than the data lake: the search index and console reports."""
