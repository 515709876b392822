-- The one accepted record per aircraft in the register.
-- uses: read_registry_tsv
SELECT icao24, typecode, operatoricao, built
FROM read_registry_tsv
WHERE length(icao24) <= 10 AND greatest(0, length(typecode), length(operatoricao), length(built)) <= 100
QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY typecode NULLS LAST, operatoricao NULLS LAST, built NULLS LAST
) = 1
