"""Plans: reports, views and data checks over the warehouse tables."""
