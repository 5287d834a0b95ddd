"""What tests share to compare rows."""


def rows_of(df, *cols):
    """Collected rows as tuples of the given columns, sorted for comparison."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))
