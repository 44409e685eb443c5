"""DataFrame-to-DataFrame operators of the roster analytics."""
