"""DataFrame operators that return either DataFrames or fitted values whose size scales with the feature count."""
