"""Run one job over a corpus folder and write its result as Parquet to a new folder.

    python -m strata <job> <corpus_folder> <output_folder>
    python -m strata --list
"""

from __future__ import annotations

import sys

from strata.operators import (apply, assets, broken_references, captions, catalog, checks, comps, descriptors, edits,
                              merged_images, metadata, pins, pixel_edits, rasters, references, text, text_edits, validate,
                              variants, versions)
from strata.session import build_session
from strata.sources import corpus, files, round_trip, writer
from strata.streaming import jobs as streams

JOBS = {
    "variant_documents": variants.variant_documents_job,
    "version_changes": versions.version_changes_job,
    "refresh_merged_images": merged_images.refresh_merged_images_job,
    "round_trip_documents": round_trip.round_trip_documents_job,
    "save_edited_documents": round_trip.save_edited_documents_job, "colocate_corpus": corpus.colocate_corpus_job,
    "unify_captions": captions.unify_captions_job, "pin_references": pins.pin_references_job, "index_descriptors": descriptors.index_descriptors_job,
    "references_broken_by_edits": broken_references.references_broken_by_edits_job,
    "incoming_assets": assets.incoming_assets_job, "build_asset_bundle": assets.build_asset_bundle_job,
    "translation_units": text.translation_units_job, "draw_list": comps.draw_list_job,
    "asset_catalog": catalog.asset_catalog_job, "group_spans": catalog.group_spans_job,
    "layer_hierarchy": catalog.layer_hierarchy_job, "layer_paths": catalog.layer_paths_job,
    "list_directories": catalog.list_directories_job, "name_collisions": catalog.name_collisions_job,
    "unreachable_assets": catalog.unreachable_assets_job, "empty_folders": catalog.empty_folders_job,
    "assign_layer_ids": catalog.assign_layer_ids_job, "resolve_paths": references.resolve_paths_job,
    "resolve_ids": references.resolve_ids_job, "check_references": references.check_references_job,
    "unused_assets": references.unused_assets_job, "document_table": metadata.document_table_job,
    "layer_table": metadata.layer_table_job, "mask_table": metadata.mask_table_job,
    "blending_ranges": metadata.blending_ranges_job, "slice_table": metadata.slice_table_job,
    "guide_table": metadata.guide_table_job, "palette_table": metadata.palette_table_job,
    "global_mask_table": metadata.global_mask_table_job, "layer_blend_modes": metadata.layer_blend_modes_job,
    "block_key_inventory": metadata.block_key_inventory_job,
    "resource_inventory": metadata.resource_inventory_job, "extract_resources": metadata.extract_resources_job,
    "extract_blocks": metadata.extract_blocks_job, "extract_thumbnails": metadata.extract_thumbnails_job,
    "extract_xmp": metadata.extract_xmp_job, "layer_color_labels": metadata.layer_color_labels_job,
    "comp_layer_states": comps.comp_layer_states_job, "extract_text": text.extract_text_job,
    "font_inventory": text.font_inventory_job, "text_geometry": text.text_geometry_job,
    "text_runs": text.text_runs_job, "text_paragraphs": text.text_paragraphs_job,
    "text_length_mismatch": text.text_length_mismatch_job, "font_usage": text.font_usage_job,
    "approx_font_reach": text.approx_font_reach_job, "replace_text": text_edits.replace_text_job,
    "restyle_runs": text_edits.restyle_runs_job, "replace_rich_text": text_edits.replace_rich_text_job,
    "justify_paragraphs": text_edits.justify_paragraphs_job, "translate_text": text_edits.translate_text_job,
    "rename_layers": edits.rename_layers_job, "update_layer_properties": edits.update_layer_properties_job,
    "set_blend_modes": edits.set_blend_modes_job, "update_masks": edits.update_masks_job,
    "move_layers": edits.move_layers_job, "move_layer_ranges": edits.move_layer_ranges_job,
    "move_siblings": edits.move_siblings_job, "replay_move_edits": edits.replay_move_edits_job,
    "delete_layers": edits.delete_layers_job, "duplicate_layers": edits.duplicate_layers_job,
    "copy_layers": edits.copy_layers_job, "add_layers": pixel_edits.add_layers_job,
    "apply_layer_edits": apply.apply_layer_edits_job, "off_canvas_layers": checks.off_canvas_layers_job,
    "orphan_rows": checks.orphan_rows_job, "validate_corpus": validate.validate_corpus_job,
    "descriptor_nodes": descriptors.descriptor_nodes_job, "layer_effects": descriptors.layer_effects_job,
    "effect_usage": descriptors.effect_usage_job, "layer_fills": descriptors.layer_fills_job,
    "patch_descriptors": descriptors.patch_descriptors_job, "corrupt_planes": rasters.corrupt_planes_job,
    "layer_rasters": rasters.layer_rasters_job, "mask_rasters": rasters.mask_rasters_job,
    "masked_rasters": rasters.masked_rasters_job, "merged_rasters": rasters.merged_rasters_job,
    "duplicate_layer_pixels": rasters.duplicate_layer_pixels_job,
    "layer_area_quantiles": rasters.layer_area_quantiles_job,
    "replace_layer_pixels": pixel_edits.replace_layer_pixels_job,
    "read_file_headers": files.read_file_headers_job, "duplicate_files": files.duplicate_files_job,
    "ingest_files": files.ingest_files_job, "write_documents": writer.write_documents_job,
    "export_layer_images": writer.export_layer_images_job,
    "latest_property_edits": streams.latest_property_edits, "reference_check_stream": streams.reference_check_stream,
    "ingest_files_stream": streams.ingest_files_stream, "apply_edit_stream": streams.apply_edit_stream,
}


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    name, root, out = argv
    spark = build_session(app_name=f"strata {name}")
    JOBS[name](spark, root).write.parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
