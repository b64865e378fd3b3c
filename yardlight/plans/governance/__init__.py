"""Tools that catch errors before they reach consumers: table health checks, lineage, query previews and a change gate."""
