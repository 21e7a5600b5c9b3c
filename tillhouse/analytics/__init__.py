"""Reports and models over the sales history. Like operators, they take and return DataFrames."""
