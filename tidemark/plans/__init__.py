"""Query plans over a folder of feed tables and the jobs that write tables."""
