"""Plans: the jobs that write the layer tables, and the dataflows built from them."""
