"""Table transformations: staging and mart models, and the analytics, data
quality, incremental, graph and learning jobs built on the star schema."""
