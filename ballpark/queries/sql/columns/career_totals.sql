count(DISTINCT season) AS seasons,
if(count(DISTINCT source_system) > 1, 'mixed', min(source_system)) AS source_system
