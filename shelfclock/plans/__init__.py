"""Reports and workflows that combine delivery and inventory data: scorecards and the dashboard."""
