"""DataFrame operators: tables, reports, registry, search, pages and graphs."""
