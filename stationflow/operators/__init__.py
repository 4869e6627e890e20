"""DataFrame operators: parsing, station joins, current-version selection, archives, graphs, series."""
