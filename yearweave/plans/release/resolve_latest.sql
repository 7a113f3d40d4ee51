SELECT channel, namespace, dataset, tier, version, path
FROM catalog_index
WHERE tier = 'remote' OR (tier = 'local' AND version = 'latest')
QUALIFY row_number() OVER (
    PARTITION BY channel, namespace, dataset ORDER BY tier, version DESC NULLS LAST, path
) = 1
