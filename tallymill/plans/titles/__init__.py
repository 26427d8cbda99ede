"""Jobs for a movie and series catalog that stores people, countries and genres as comma-separated lists."""
