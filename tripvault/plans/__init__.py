"""Plans: grouped analyses, request planning and end-to-end pipeline runs."""
