SELECT * FROM {{parsed_manifests}} WHERE ends_with(manifest_key, '.manifest.json')
