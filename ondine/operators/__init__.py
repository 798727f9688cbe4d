"""DataFrame-to-DataFrame operators of the feed: collect, index, airings and analytics."""
