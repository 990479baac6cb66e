"""Load history reports for the raw table: overlap, revisions, schema drift and gaps."""
