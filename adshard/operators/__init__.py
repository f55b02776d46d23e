"""DataFrame operators: relational building blocks, table mutations and partition rewrites."""
