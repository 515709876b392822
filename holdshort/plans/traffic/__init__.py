"""Traffic volume, spatial distribution and airport catchment coverage."""
